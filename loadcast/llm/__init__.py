"""Training-corpus operators: language ID, deduplication, decontamination, privacy, quality, packing."""
