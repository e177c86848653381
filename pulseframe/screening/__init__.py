"""Business rules and pipeline steps for the screening programme, implemented as DataFrame transformations."""
