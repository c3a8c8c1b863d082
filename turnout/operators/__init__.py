"""DataFrame -> DataFrame operators: joins, analytical views, dashboard figures, checks."""
