"""Topic-level jobs: tailing, listing, resuming from offsets, snapshots, health and load."""
