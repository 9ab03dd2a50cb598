"""ETL pipelines that load source deliveries through the raw and clean stages into the warehouse."""
