"""DataFrame transformations: the service's business logic and the skew-resistant primitives it is built on."""
