"""Predict the timing and contents of each customer's next order from point-of-sale line items."""

from tillcast.settings import Settings
from tillcast.sources.tables import Tables

__all__ = ["Settings", "Tables"]
