"""Read vendor sources and write warehouse tables."""
