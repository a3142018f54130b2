"""Shot mix analysis: how shot selection changed from season to season."""
