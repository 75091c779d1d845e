"""Training, persistence and inference for topic, sentiment and part-of-speech models."""
