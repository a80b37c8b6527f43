"""DataFrame -> DataFrame operators: entitlements, usage metering, ad spend, resource counts and
data-quality checks."""
