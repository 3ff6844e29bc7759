"""Jobs composed from the operators: ready-made queries and the daily pipeline."""
