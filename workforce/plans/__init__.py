"""The jobs: warehouse loads, quality checks, reports and the attrition model."""
