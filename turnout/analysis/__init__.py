"""No-show analyses on the raw extract, using patient IDs as stored."""
