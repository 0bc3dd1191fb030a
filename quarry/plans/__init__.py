"""End-to-end jobs: read the tables in a folder, run the operators, write or return results."""
