"""Text-corpus preparation for language-model training: cleaning, deduplication, scanning, archiving, mixing, packing."""
