"""DataFrame transformations. Operators take no paths; the jobs in ``riskloom.plans`` write the output."""
