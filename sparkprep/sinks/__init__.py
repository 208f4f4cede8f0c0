"""Writers: round-trip-safe CSV, and warehouse tables with append, atomic replacement and merge."""
