from passagework.cli import main

main()
