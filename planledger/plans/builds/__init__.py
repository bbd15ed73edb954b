"""Jobs that create builds and inspect them before deployment."""
