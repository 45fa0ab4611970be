"""Raw source profiling, used to justify the quality gate thresholds and the matching rules."""
