"""Native Column expressions that add no stages to a query plan and can be optimized by Catalyst."""
