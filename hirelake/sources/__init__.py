"""Reading raw ATS exports and writing warehouse tables."""
