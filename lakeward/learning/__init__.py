"""Lightweight models trained on lake data and run history for capacity planning and fleet maintenance."""
