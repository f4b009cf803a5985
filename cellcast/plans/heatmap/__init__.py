"""Monthly severity heat maps of the world grid."""
