"""Reports over the mart. Unknown outcomes count in the denominator but not as no-shows."""
