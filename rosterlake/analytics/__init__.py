"""Reports on staffing, residents and inspections that go beyond the dashboard."""
