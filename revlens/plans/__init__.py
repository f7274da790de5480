"""Plans: staged warehouse tables, per-report jobs and end-to-end builds."""
