"""Transform raw road links into directed edges, street chains and the road dimension table."""
