"""Query plans: snapshots, reports, analytics and the scheduled refresh."""
