"""Named jobs: each reads a folder of tables and returns one report or table."""
