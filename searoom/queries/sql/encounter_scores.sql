SELECT mmsi_a, mmsi_b, reward, distance_cost, flag_cost, validation_score FROM assessed_encounters
