"""Training, tuning, persistence and inference for land-cover models."""
