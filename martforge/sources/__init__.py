"""Reading raw extracts, storing warehouse tables and exporting them."""
