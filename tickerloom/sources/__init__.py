"""Input feed readers, and the tables and databases that store results."""
