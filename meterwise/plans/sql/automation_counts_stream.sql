$__automation_counts
