"""Build, load, audit and reassemble the six warehouse tables."""
