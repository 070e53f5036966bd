"""Writers of listings, reports and stored counts."""

__all__ = [
]
