"""Load templates, named jobs, and the fact and dimension loads built on them."""
