"""DataFrame transformations.

The operators share the schemas below. Times are epoch seconds in columns named ``t`` or ``*_t``.

pings
    ``mmsi, t, lat, lon, sog, name, ship_type``: one row per report that passed cleaning.
tracks
    Deduplicated pings with spikes removed, plus ``copies`` (how often the ping was received),
    ``leads_second`` (whether it is the vessel's first ping of that second in track order) and
    ``shares_second`` (whether the vessel has another distinct ping in that second).
pairs
    Two pings of different vessels, with columns suffixed ``_a`` and ``_b`` and ``mmsi_a < mmsi_b``.
encounters
    The closest ping pair of two vessels, with ``collision_t``, ``collision_lat`` and
    ``collision_lon``.

A ``scope`` argument lists columns, such as ``area_id``, that partition a DataFrame into groups
that are searched independently within a single query plan.
"""
