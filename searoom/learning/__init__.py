"""Machine learning models trained on vessel tracks."""
