"""Query plans: DataFrame-to-DataFrame functions for every report and
analysis. They never collect rows; a sink or the caller runs them."""
