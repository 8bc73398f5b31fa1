"""Word lists used to build realistic fake names, per locale.

These are ordinary, common given names and surnames; a fake full name is two
different picks from each list, so the lists need no relation to any real person.
"""

from __future__ import annotations

# Common Portuguese given names.
PT_GIVEN_NAMES = (
    "Afonso", "Alice", "Amélia", "Ana", "André", "António", "Artur", "Beatriz",
    "Bernardo", "Bruno", "Camila", "Carla", "Carlos", "Carolina", "Catarina",
    "Cecília", "Cláudia", "Constança", "Cristina", "Daniel", "David", "Diana",
    "Diogo", "Duarte", "Eduardo", "Elisa", "Emanuel", "Fábio", "Filipa", "Filipe",
    "Francisca", "Francisco", "Gabriel", "Gabriela", "Gonçalo", "Guilherme",
    "Helena", "Henrique", "Hugo", "Inês", "Isabel", "Íris", "Jaime", "Joana",
    "João", "Joaquim", "Jorge", "José", "Júlia", "Laura", "Leonor", "Lourenço",
    "Luana", "Lucas", "Luís", "Luísa", "Madalena", "Manuel", "Mafalda", "Marco",
    "Margarida", "Maria", "Mariana", "Marta", "Martim", "Matilde", "Mateus",
    "Miguel", "Mónica", "Nuno", "Patrícia", "Paulo", "Pedro", "Raquel", "Ricardo",
    "Rita", "Rodrigo", "Rosa", "Rui", "Salvador", "Santiago", "Sara", "Sebastião",
    "Sérgio", "Simão", "Sofia", "Susana", "Teresa", "Tiago", "Tomás", "Valentina",
    "Vasco", "Vera", "Vicente", "Vítor", "Xavier", "Yara", "Zacarias",
    "Abel", "Adelaide", "Adriana", "Alberto", "Alexandra", "Alexandre", "Álvaro", "Andreia", "Anabela", "Aurora",
    "Benedita", "Benjamim", "Bianca", "Caetana", "Celeste", "Clara", "Cristiano", "Débora", "Dinis", "Dulce",
    "Elsa", "Emília", "Ernesto", "Eva", "Fátima", "Fernanda", "Fernando", "Frederico", "Gil", "Glória",
    "Graça", "Gustavo", "Iara", "Irene", "Ivo", "Jacinta", "Leandro", "Lídia", "Lúcia", "Marcelo",
    "Mário", "Marília", "Natália", "Noémia", "Olga", "Óscar", "Paula", "Rafael", "Rafaela", "Renato",
    "Rúben", "Samuel", "Sandra", "Sílvia", "Sónia", "Telmo", "Tatiana", "Valter", "Vanessa", "Virgínia",
)

# Common Portuguese surnames.
PT_SURNAMES = (
    "Almeida", "Alves", "Amaral", "Antunes", "Araújo", "Azevedo", "Baptista",
    "Barbosa", "Barros", "Borges", "Branco", "Brito", "Cabral", "Caldeira",
    "Campos", "Cardoso", "Carneiro", "Carvalho", "Castro", "Coelho", "Correia",
    "Costa", "Cruz", "Cunha", "Dias", "Domingues", "Esteves", "Faria", "Fernandes",
    "Ferreira", "Figueiredo", "Fonseca", "Freitas", "Gaspar", "Gomes", "Gonçalves",
    "Guerreiro", "Henriques", "Jesus", "Leal", "Leite", "Lima", "Lopes", "Macedo",
    "Machado", "Magalhães", "Marques", "Martins", "Matos", "Medeiros", "Melo",
    "Mendes", "Miranda", "Monteiro", "Morais", "Moreira", "Mota", "Moura", "Neves",
    "Nogueira", "Nunes", "Oliveira", "Pacheco", "Paiva", "Pereira", "Pestana",
    "Pinheiro", "Pinto", "Pires", "Ramos", "Rebelo", "Reis", "Ribeiro", "Rocha",
    "Rodrigues", "Sá", "Salgado", "Santos", "Silva", "Simões", "Soares", "Sousa",
    "Tavares", "Teixeira", "Valente", "Vaz", "Veloso", "Vieira",
    "Abreu", "Aguiar", "Albuquerque", "Amorim", "Andrade", "Anjos", "Assunção", "Bastos", "Batista", "Bento",
    "Bernardes", "Braga", "Bragança", "Cordeiro", "Couto", "Damas", "Duarte", "Farinha", "Ferraz", "Frade",
    "Franco", "Frias", "Garcia", "Godinho", "Gouveia", "Graça", "Guedes", "Guimarães", "Jardim", "Lacerda",
    "Lobo", "Loureiro", "Lourenço", "Madeira", "Maia", "Malheiro", "Marinho", "Mascarenhas", "Matias", "Mesquita",
    "Moniz", "Morgado", "Nascimento", "Negrão", "Norton", "Palma", "Parreira", "Passos", "Pedrosa", "Peixoto",
    "Pimenta", "Pimentel", "Portela", "Prates", "Quintela", "Rangel", "Raposo", "Roque", "Sampaio", "Saraiva",
    "Seabra", "Sequeira", "Serra", "Severino", "Toscano", "Trindade", "Varela", "Vasconcelos", "Viana", "Vilela",
)

# Common Brazilian given names.
BR_GIVEN_NAMES = (
    "Adriano", "Alessandra", "Aline", "Amanda", "Anderson", "Antônio", "Ariane", "Bruna", "Caio", "Camila",
    "Carlos", "Cauã", "Cíntia", "Cláudio", "Cristiane", "Daiane", "Danilo", "Débora", "Denise", "Diego",
    "Douglas", "Edson", "Elaine", "Emerson", "Enzo", "Érica", "Fabiana", "Fabrício", "Felipe", "Fernanda",
    "Flávia", "Gabriel", "Gilberto", "Giovana", "Guilherme", "Heitor", "Igor", "Isabela", "Ítalo", "Jaqueline",
    "Jéssica", "João", "Jônatas", "Juliana", "Kauê", "Larissa", "Letícia", "Lívia", "Luana", "Luciana",
    "Luiz", "Luiza", "Marcelo", "Márcia", "Maurício", "Mônica", "Murilo", "Natália", "Otávio", "Patrícia",
    "Priscila", "Rafael", "Raíssa", "Reginaldo", "Renata", "Roberta", "Robson", "Rodrigo", "Sabrina", "Simone",
    "Tainá", "Tatiane", "Thaís", "Thiago", "Vagner", "Vanessa", "Vinícius", "Vitória", "Wellington", "Yasmin",
)

# Common Brazilian surnames.
BR_SURNAMES = (
    "Aguiar", "Alencar", "Almeida", "Alves", "Andrade", "Araújo", "Arruda", "Assis", "Azevedo", "Barbosa",
    "Barreto", "Batista", "Bezerra", "Bittencourt", "Borges", "Brandão", "Camargo", "Campos", "Cardoso", "Carvalho",
    "Cavalcanti", "Coelho", "Correia", "Costa", "Cunha", "Dantas", "Diniz", "Duarte", "Farias", "Fernandes",
    "Ferraz", "Ferreira", "Figueiredo", "Fonseca", "Freire", "Freitas", "Furtado", "Gomes", "Gonçalves", "Guimarães",
    "Lacerda", "Leite", "Lima", "Lopes", "Macedo", "Machado", "Maciel", "Magalhães", "Martins", "Medeiros",
    "Melo", "Mendonça", "Menezes", "Monteiro", "Moraes", "Moreira", "Moura", "Nascimento", "Nogueira", "Novaes",
    "Oliveira", "Pacheco", "Peixoto", "Pereira", "Pimentel", "Pinheiro", "Queiroz", "Ramalho", "Rezende", "Ribeiro",
    "Rocha", "Sampaio", "Santana", "Siqueira", "Souza", "Teixeira", "Toledo", "Vargas", "Vasconcelos", "Xavier",
)

# Common Spanish given names.
ES_GIVEN_NAMES = (
    "Adrián", "Agustín", "Aitana", "Alba", "Alejandro", "Alicia", "Álvaro", "Amparo", "Andrés", "Ángela",
    "Antonio", "Beatriz", "Begoña", "Belén", "Blanca", "Candela", "Carlos", "Carmen", "Carolina", "César",
    "Clara", "Concepción", "Cristina", "Daniel", "Diego", "Dolores", "Elena", "Emilio", "Enrique", "Esteban",
    "Esther", "Eugenia", "Felipe", "Fernando", "Francisco", "Gonzalo", "Guillermo", "Héctor", "Ignacio", "Inés",
    "Irene", "Isabel", "Iván", "Javier", "Joaquín", "Jorge", "José", "Juan", "Julia", "Laura",
    "Lorena", "Lucía", "Luis", "Manuel", "Marcos", "María", "Marina", "Mario", "Marta", "Mercedes",
    "Miguel", "Mónica", "Nicolás", "Noelia", "Nuria", "Pablo", "Paloma", "Patricia", "Pedro", "Pilar",
    "Rafael", "Ramón", "Raúl", "Rocío", "Rosario", "Rubén", "Sergio", "Silvia", "Teresa", "Vicente",
)

# Common Spanish surnames.
ES_SURNAMES = (
    "Aguilar", "Alonso", "Álvarez", "Arias", "Benítez", "Blanco", "Bravo", "Caballero", "Cabrera", "Calvo",
    "Campos", "Cano", "Carmona", "Carrasco", "Castillo", "Castro", "Cortés", "Crespo", "Cruz", "Delgado",
    "Díaz", "Díez", "Domínguez", "Durán", "Esteban", "Fernández", "Ferrer", "Flores", "Fuentes", "Gallardo",
    "Gallego", "García", "Garrido", "Gil", "Giménez", "Gómez", "González", "Guerrero", "Gutiérrez", "Hernández",
    "Herrera", "Herrero", "Hidalgo", "Ibáñez", "Iglesias", "Jiménez", "León", "López", "Lorenzo", "Lozano",
    "Márquez", "Martín", "Martínez", "Medina", "Méndez", "Molina", "Montero", "Morales", "Moreno", "Muñoz",
    "Navarro", "Núñez", "Ortega", "Ortiz", "Pascual", "Peña", "Pérez", "Prieto", "Ramírez", "Ramos",
    "Rodríguez", "Romero", "Rubio", "Ruiz", "Sánchez", "Santiago", "Serrano", "Suárez", "Vázquez", "Vidal",
)

# Common given names of the United States.
US_GIVEN_NAMES = (
    "Aaron", "Abigail", "Alexander", "Amanda", "Amy", "Andrew", "Angela", "Anthony", "Ashley", "Benjamin",
    "Brandon", "Brenda", "Brian", "Carol", "Catherine", "Charles", "Christine", "Christopher", "Cynthia", "Daniel",
    "Deborah", "Dennis", "Donna", "Dorothy", "Edward", "Elizabeth", "Emily", "Emma", "Eric", "Frank",
    "Gary", "George", "Gregory", "Hannah", "Heather", "Helen", "Jack", "Jacob", "James", "Janet",
    "Jason", "Jeffrey", "Jennifer", "Jessica", "John", "Joshua", "Julie", "Karen", "Kathleen", "Kenneth",
    "Kevin", "Kimberly", "Larry", "Lauren", "Linda", "Margaret", "Mark", "Mary", "Matthew", "Megan",
    "Melissa", "Michael", "Michelle", "Nancy", "Nathan", "Nicole", "Olivia", "Patrick", "Rachel", "Rebecca",
    "Richard", "Robert", "Ryan", "Samantha", "Scott", "Stephen", "Susan", "Thomas", "Timothy", "William",
)

# Common surnames of the United States.
US_SURNAMES = (
    "Adams", "Allen", "Anderson", "Bailey", "Baker", "Bell", "Bennett", "Brooks", "Brown", "Butler",
    "Campbell", "Carter", "Clark", "Coleman", "Collins", "Cook", "Cooper", "Cox", "Davis", "Edwards",
    "Evans", "Fisher", "Foster", "Gray", "Green", "Griffin", "Hall", "Harris", "Hayes", "Henderson",
    "Hill", "Howard", "Hughes", "Jackson", "Jenkins", "Johnson", "Jones", "Kelly", "King", "Lewis",
    "Long", "Marshall", "Martin", "Miller", "Mitchell", "Moore", "Morgan", "Morris", "Murphy", "Myers",
    "Nelson", "Parker", "Patterson", "Perry", "Peterson", "Phillips", "Powell", "Price", "Reed", "Reynolds",
    "Richardson", "Roberts", "Robinson", "Rogers", "Ross", "Russell", "Sanders", "Scott", "Simmons", "Smith",
    "Stewart", "Sullivan", "Taylor", "Thompson", "Turner", "Walker", "Watson", "White", "Wilson", "Wright",
)

# Reserved example domains for fake addresses.
FAKE_EMAIL_DOMAINS = ("example.com", "example.org", "example.net")

LOCALES = {
    "pt_PT": (PT_GIVEN_NAMES, PT_SURNAMES),
    "pt_BR": (BR_GIVEN_NAMES, BR_SURNAMES),
    "es_ES": (ES_GIVEN_NAMES, ES_SURNAMES),
    "en_US": (US_GIVEN_NAMES, US_SURNAMES),
}


def words_for(locale: str):
    try:
        return LOCALES[locale]
    except KeyError:
        raise ValueError(f"no word lists for locale {locale!r}; known: {sorted(LOCALES)}")
