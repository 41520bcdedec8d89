"""Models for the model stage. Real deployments pass their own factory."""

__all__ = []
