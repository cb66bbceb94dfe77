"""DataFrame-to-DataFrame operators: tags, boundaries, rings, polygons, containment, cells, events."""
