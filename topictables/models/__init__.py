"""Models fitted on stored orders and flush metadata."""
