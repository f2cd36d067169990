"""Models fitted to the bars and profiles. ``bars`` must have one row per symbol and date."""


class ConvergenceError(RuntimeError):
    """Raised when an iterative fit reaches its iteration limit without converging."""
