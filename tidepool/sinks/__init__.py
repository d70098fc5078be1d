"""Writers: bucketed and rolling text files, keyed upserts, hashes, topics."""
