"""Schema definitions for the built-in graphs.

File names, labels, edge types, CSV headers and search aliases match those that labs already
use, including any misspellings.
"""

from omicweave.graph.schema import EdgeSpec, GraphSchema, NodeSpec, Property


def _text_property(name: str, header: str | None = None) -> Property:
    return Property(name, header or name)


def _numeric_property(name: str) -> Property:
    return Property(name, name, numeric=True)


def _search_aliases(**aliases: str) -> tuple[tuple[str, str], ...]:
    return tuple(aliases.items())


# Metabolite graph: metabolite annotations from public databases, plus the lab's samples.
METABOLITE = NodeSpec("metabolites", "Metabolite", ("ramp_id",))
SYNONYM = NodeSpec(
    "synonyms",
    "Synonym",
    ("analyte_synonym_id",),
    (_text_property("synonym_text", "synonym"),),
)
CHEM_PROPS = NodeSpec(
    "chem_props",
    "Chem_Props",
    ("chem_source_id",),
    (
        _text_property("inchi"),
        _text_property("inchi_key"),
        _text_property("inchi_key_prefix"),
        _text_property("iso_smiles"),
        _numeric_property("mw"),
        _numeric_property("monoisotop_mass"),
        _text_property("common_name"),
        _text_property("mol_formula"),
    ),
)
METABOLITE_CLASS = NodeSpec(
    "metabolite_class",
    "Class",
    ("metabolite_class_id", "meatbolite_class_id"),
    (
        _text_property("class_source_id"),
        _text_property("class_level_name"),
        _text_property("class_name"),
        _text_property("class_source", "source"),
    ),
)
PATHWAY = NodeSpec(
    "pathways",
    "Pathway",
    ("pathwayRampId",),
    (
        _text_property("source_id", "sourceId"),
        _text_property("pathway_type", "type"),
        _text_property("pathway_category", "pathwayCategory"),
        _text_property("pathway_name", "pathwayName"),
    ),
    _search_aliases(pathway_name="pathwayName"),
)
ONTOLOGY = NodeSpec(
    "ontology",
    "Ontology",
    ("rampOntologyId",),
    (
        _text_property("common_name", "commonName"),
        _text_property("ontology_type", "HMDBOntologyType"),
        _text_property("met_count", "metCount"),
    ),
)
FEATURE = NodeSpec(
    "features",
    "Reference_Feature",
    ("reference_feature_id",),
    (
        _text_property("feature_name", "name"),
        _text_property("formula"),
        _text_property("precursor_mz"),
        _text_property("inchikey"),
        _text_property("retention_time"),
    ),
)
SAMPLE = NodeSpec(
    "samples",
    "Sample",
    ("sample_id",),
    (
        _text_property("sample_file", "filename"),
        _text_property("sample_condition", "condition"),
        _text_property("replicate"),
        _text_property("ion_mode"),
    ),
)
EXPERIMENT = NodeSpec(
    "experiments",
    "Experiment",
    ("experiment_id",),
    (
        _text_property("experiment_desc"),
        _text_property("mass_spec"),
        _text_property("chromatography"),
    ),
)
METABOLITE_GRAPH = GraphSchema(
    "metabolite",
    (
        METABOLITE,
        SYNONYM,
        CHEM_PROPS,
        METABOLITE_CLASS,
        PATHWAY,
        ONTOLOGY,
        FEATURE,
        SAMPLE,
        EXPERIMENT,
    ),
    (
        EdgeSpec("has_class", METABOLITE, "HAS_CLASS", METABOLITE_CLASS),
        EdgeSpec(
            "contains_metabolite",
            PATHWAY,
            "CONTAINS_METABOLITE",
            METABOLITE,
            (_text_property("edge_source", "pathwaySource"),),
        ),
        EdgeSpec("has_ontology", METABOLITE, "HAS_ONTOLOGY", ONTOLOGY),
        EdgeSpec(
            "has_synonym",
            METABOLITE,
            "HAS_SYNONYM",
            SYNONYM,
            (_text_property("edge_source", "source"),),
        ),
        EdgeSpec(
            "has_properties",
            METABOLITE,
            "HAS_PROPERTIES",
            CHEM_PROPS,
            (_text_property("edge_source", "chem_data_source"),),
        ),
        EdgeSpec("matches_to", FEATURE, "MATCHES_TO", METABOLITE),
        EdgeSpec("part_of", SAMPLE, "MATCHES_TO", EXPERIMENT),
    ),
)

# Added to a stored metabolite graph to link experiments to the metabolites they identified.
IDENTIFIED = EdgeSpec(
    "identified",
    EXPERIMENT,
    "IDENTIFIED",
    METABOLITE,
    (
        _text_property("inchikey"),
        _text_property("chebi_id"),
        _text_property("ion_mode"),
        _numeric_property("average_mz"),
    ),
)

# Reaction graph: an organism's pathways, reactions, metabolites and enzymes.
REACTION_METABOLITE = NodeSpec(
    "metabolites",
    "Metabolite",
    ("metabolite_id",),
    (
        _text_property("node_name", "metabolite_name"),
        _text_property("chemical_formula"),
        _numeric_property("molecular_weight"),
    ),
    _search_aliases(node_key="metaboliteID", node_name="name"),
)
REACTION = NodeSpec(
    "reactions",
    "Reaction",
    ("reaction_id",),
    (_text_property("node_name", "reaction_name"),),
    _search_aliases(node_key="reactionID", node_name="name"),
)
REACTION_PATHWAY = NodeSpec(
    "pathways",
    "Pathway",
    ("pathway_id",),
    (_text_property("node_name", "pathway_name"),),
    _search_aliases(node_key="pathwayID", node_name="name"),
)
REACTION_PROTEIN = NodeSpec(
    "proteins",
    "Protein",
    ("protein_id",),
    (_text_property("node_name", "product_name"), _text_property("gene_name")),
    _search_aliases(node_key="proteinID", node_name="product", gene_name="gene"),
)
REACTION_GRAPH = GraphSchema(
    "reaction",
    (REACTION_METABOLITE, REACTION, REACTION_PATHWAY, REACTION_PROTEIN),
    (
        EdgeSpec(
            "reaction_to_metabolite",
            REACTION,
            "CONTAINS",
            REACTION_METABOLITE,
            (_text_property("edge_role", "role"),),
        ),
        EdgeSpec("pathway_to_reaction", REACTION_PATHWAY, "INCLUDES", REACTION),
        EdgeSpec("protein_to_reaction", REACTION_PROTEIN, "CATALYZES", REACTION),
    ),
)

# Measurement graph: per-sample abundances. It has no node tables, as its edges link nodes of the two graphs above.
_MEASUREMENT_PROPERTIES = (
    _text_property("experiment_id"),
    _numeric_property("abundance"),
)
MEASUREMENT_GRAPH = GraphSchema(
    "measurement",
    (),
    (
        EdgeSpec(
            "quantified",
            SAMPLE,
            "QUANTIFICATION",
            REACTION_PROTEIN,
            _MEASUREMENT_PROPERTIES,
        ),
        EdgeSpec("detected", SAMPLE, "DETECTED", METABOLITE, _MEASUREMENT_PROPERTIES),
    ),
)

# Proteomics graph: the peptides and proteins detected in each experiment and sample.
PROTEOMICS_EXPERIMENT = NodeSpec("experiments", "Experiment", ("experiment_id",))
PEPTIDE = NodeSpec("peptides", "Peptide", ("peptide_sequence",))
PROTEIN = NodeSpec("proteins", "Protein", ("uniprot_id",))
PROTEOMICS_SAMPLE = NodeSpec("samples", "Sample", ("sample_id",))
PROTEOMICS_GRAPH = GraphSchema(
    "proteomics",
    (PROTEOMICS_EXPERIMENT, PEPTIDE, PROTEIN, PROTEOMICS_SAMPLE),
    (
        EdgeSpec("MAXQUANT", PROTEOMICS_EXPERIMENT, "MAXQUANT", PEPTIDE),
        EdgeSpec("INFERENCE", PEPTIDE, "INFERENCE", PROTEIN),
        EdgeSpec(
            "QUANTIFICATION",
            PROTEOMICS_SAMPLE,
            "QUANTIFICATION",
            PROTEIN,
            (_numeric_property("lfq_intensity"),),
        ),
    ),
)
