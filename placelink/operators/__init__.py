"""Record linkage steps, implemented as DataFrame transformations."""
