"""crmlake: current-state CRM snapshots, support-case and clickstream reporting on Spark."""
