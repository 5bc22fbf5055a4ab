"""The retail jobs: curated layer, star schema, reports, audits and the full run."""
