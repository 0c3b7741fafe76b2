"""Preparation of training text: finding secrets and personal data, removing copies, scoring, mixing and packing."""
