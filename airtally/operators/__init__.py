"""DataFrame transformations for each step of a load, from the client list to the extract rows."""
