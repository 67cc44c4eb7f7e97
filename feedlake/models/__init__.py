"""Text models trained on the archive, and adapters for pretrained models."""
