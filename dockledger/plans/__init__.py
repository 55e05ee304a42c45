"""Pipeline layers from raw feeds to the clean table, and the reports built on them."""
