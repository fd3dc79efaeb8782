"""DataFrame-to-DataFrame operators: filters, grids, rollups, maps, regions, drill-downs."""
