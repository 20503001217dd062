"""Readers of the stored tables, the landed sheets and the order-derived stand-in facts."""
