"""Data quality: declarative checks, quality gates built on them, and name matching audits."""
