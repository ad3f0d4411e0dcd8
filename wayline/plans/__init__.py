"""Jobs and reports composed from the operators, and runners that store them."""
