"""End-to-end jobs that take paths: text reports, loads and incremental table updates."""
