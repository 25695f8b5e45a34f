"""End-to-end jobs: scan the tables of a folder, run operators, persist where required."""
