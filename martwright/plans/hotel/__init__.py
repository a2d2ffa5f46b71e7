"""Hotel pipeline: raw CSV exports to audited bronze, cleansed silver, gold and a dashboard."""
