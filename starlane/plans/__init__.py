"""The retail jobs: sales reports, warehouse tables, audits, history, upkeep."""
