"""Distributed training, scoring and the model registry for the digit classifier."""
