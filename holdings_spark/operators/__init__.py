"""Holdings business logic, implemented as DataFrame transformations."""
