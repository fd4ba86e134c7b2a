"""Jobs and reports built from the operators: loads, KPIs, cohorts and data-quality views."""
