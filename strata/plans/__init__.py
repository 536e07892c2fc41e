"""Pipeline stages and the jobs built from them."""
