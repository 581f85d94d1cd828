"""The data model: transformations from the raw feeds to the relational and warehouse tables."""
