"""Per-vessel track processing: cleaning, segmentation, resampling and downsampling."""
