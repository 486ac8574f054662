"""Behaviour profiles and the models trained on them."""
